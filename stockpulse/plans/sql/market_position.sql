-- uses: daily h r agg f0 f latest_quote market mp mpos
SELECT * FROM mpos
