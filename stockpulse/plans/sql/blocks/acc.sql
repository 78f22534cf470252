SELECT * FROM clean WHERE reject_reason IS NULL
