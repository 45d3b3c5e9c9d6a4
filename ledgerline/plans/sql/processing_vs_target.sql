SELECT CAST({{ratio: sum(processing_days) ;; count(processing_days) ;; 2 ;; 1}} AS DECIMAL(10,2))
         AS avg_processing_days,
       3 AS target_days,
       CASE WHEN count(processing_days) > 0 THEN sum(processing_days) <= 3 * count(processing_days)
       END AS on_target
FROM live
