-- Reporter release records with typed period, prior period and release timestamps
-- (DuckDB dialect; trade_availability registered as a view).
SELECT datasetcode, typecode, freqcode, period, reportercode, reporteriso, reporterdesc, classificationcode,
       classificationsearchcode,
       CAST(isoriginalclassification AS BIGINT) AS isoriginalclassification,
       CAST(isextendedflowcode AS BIGINT) AS isextendedflowcode,
       CAST(isextendedpartnercode AS BIGINT) AS isextendedpartnercode,
       CAST(isextendedpartner2code AS BIGINT) AS isextendedpartner2code,
       CAST(isextendedcmdcode AS BIGINT) AS isextendedcmdcode,
       CAST(isextendedcustomscode AS BIGINT) AS isextendedcustomscode,
       CAST(isextendedmotcode AS BIGINT) AS isextendedmotcode,
       totalrecords, datasetchecksum, firstreleased, lastreleased, totalrecords_prev, prev_periods,
       totalrecords_normalized,
       strptime(period || '01', '%Y%m%d') AS period_date,
       strptime(CAST(prev_periods AS VARCHAR) || '01', '%Y%m%d') AS prev_periods_date,
       COALESCE(
           CASE WHEN regexp_full_match(lastreleased, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}.*')
                THEN TRY_CAST(replace(replace(lastreleased, 'T', ' '), 'Z', '') AS TIMESTAMP) END,
           CASE WHEN regexp_full_match(lastreleased, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(lastreleased, '%d/%m/%Y') END,
           CASE WHEN regexp_full_match(lastreleased, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(lastreleased, '%Y-%m-%d') END
       ) AS lastreleased_ts
FROM trade_availability
