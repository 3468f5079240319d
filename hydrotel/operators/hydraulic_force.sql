-- Blade servo force in kN of every distinct sample.
SELECT DISTINCT recording_id, seq,
       (Pres_Cerr_Alab * 1.7917176460887523::DOUBLE - Pres_Abr_Alab * 1.4393018246862423::DOUBLE) * 20.0::DOUBLE AS force
FROM sensor_samples
