"""Operators for preparing text corpora: filters, duplicate search, tokens and chats."""
