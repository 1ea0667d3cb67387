-- uses: counted_bytes
SELECT * FROM counted_bytes
