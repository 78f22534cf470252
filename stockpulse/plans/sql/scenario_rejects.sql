-- uses: rej ok
SELECT scenario_id, kind, reason FROM rej WHERE reason IS NOT NULL
