-- Hydraulic force of every distinct sample and its K factor: the not-a-knot
-- cubic spline through the nine calibration points, one polynomial piece per
-- interval between knots (coefficients a + b*t + c*t^2 + d*t^3, t = force - knot).
-- Null outside 100 to 1782 kN and for null or NaN force.
WITH s AS (
    SELECT DISTINCT recording_id, seq,
           (Pres_Cerr_Alab * 1.7917176460887523::DOUBLE - Pres_Abr_Alab * 1.4393018246862423::DOUBLE) * 20.0::DOUBLE AS force
    FROM sensor_samples
)
SELECT recording_id, seq, force,
       CASE WHEN isnan(force) THEN NULL
         WHEN force >= 100.0 AND force <= 223.0
              THEN 2.331 + (force - 100.0) * (0.000987804905679884 + (force - 100.0) * (-2.0129490672418703e-06 + (force - 100.0) * 2.593087149144806e-08))
         WHEN force >= 223.0 AND force <= 446.0
              THEN 2.4703 + (force - 223.0) * (0.0016695438995207377 + (force - 223.0) * (7.555542513102464e-06 + (force - 223.0) * 2.5930871491448064e-08))
         WHEN force >= 446.0 AND force <= 668.0
              THEN 3.5059 + (force - 446.0) * (0.008907864785559098 + (force - 446.0) * (2.490329554088122e-05 + (force - 446.0) * 3.1497896743446325e-08))
         WHEN force >= 668.0 AND force <= 891.0
              THEN 7.0554 + (force - 668.0) * (0.024621955035022382 + (force - 668.0) * (4.588089477201647e-05 + (force - 668.0) * 9.954672808451593e-09))
         WHEN force >= 891.0 AND force <= 1114.0
              THEN 14.9381 + (force - 891.0) * (0.0465699418756162 + (force - 891.0) * (5.2540570880870586e-05 + (force - 891.0) * -3.475222139847544e-08))
         WHEN force >= 1114.0 AND force <= 1337.0
              THEN 27.5506 + (force - 1114.0) * (0.06481845683471013 + (force - 1114.0) * (2.9291334765290515e-05 + (force - 1114.0) * -5.674204057592935e-08))
         WHEN force >= 1337.0 AND force <= 1560.0
              THEN 42.8325 + (force - 1337.0) * (0.06941721733262853 + (force - 1337.0) * (-8.669090380006221e-06 + (force - 1337.0) * -7.811254214604015e-08))
         WHEN force >= 1560.0 AND force <= 1782.0
              THEN 57.0152 + (force - 1560.0) * (0.05389742719800446 + (force - 1560.0) * (-6.092638107570708e-05 + (force - 1560.0) * -7.811254214604018e-08))
       END AS "K"
FROM s
