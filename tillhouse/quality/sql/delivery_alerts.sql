-- uses: ingest_batch_stats
WITH nights AS (
    SELECT ingestion_date, records_read, invalid_pct FROM ingest_batch_stats
    UNION ALL
    SELECT unnest(generate_series(coalesce(max(ingestion_date) + 1, DATE '2024-07-01'),
                                  DATE '2024-07-01', INTERVAL 1 DAY))::DATE, 0, NULL
    FROM ingest_batch_stats
),
compared AS (
    SELECT n.ingestion_date, n.records_read, median(e.records_read)::DOUBLE AS usual_records,
           n.invalid_pct, median(e.invalid_pct) AS usual_invalid_pct
    FROM nights n
    LEFT JOIN nights e
        ON n.ingestion_date - e.ingestion_date BETWEEN 1 AND 14 AND e.records_read > 0
    GROUP BY ALL
),
judged AS (
    SELECT ingestion_date,
           CASE
               WHEN records_read = 0 THEN 'no_delivery'
               WHEN invalid_pct > usual_invalid_pct + 10 THEN 'many_rejects'
               WHEN records_read * 2 < usual_records THEN 'few_records'
               WHEN records_read > usual_records * 2 THEN 'many_records'
           END AS alert,
           * EXCLUDE (ingestion_date)
    FROM compared
)
SELECT * FROM judged WHERE alert IS NOT NULL
