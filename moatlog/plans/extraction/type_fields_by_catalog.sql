-- uses: typed_fields
SELECT * FROM typed_fields
