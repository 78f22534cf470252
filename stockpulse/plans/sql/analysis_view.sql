-- uses: daily h
SELECT * FROM h
