-- uses: qs tags
SELECT * FROM tags
