-- Blade position in degrees: Alabes * (37 - 10) / 100.
SELECT DISTINCT recording_id, seq, Alabes * 0.27::DOUBLE AS angle FROM sensor_samples
