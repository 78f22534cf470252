-- uses: daily h qs tags cat words t1 t2 links
SELECT * FROM links
