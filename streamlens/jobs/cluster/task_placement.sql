-- uses: placed
SELECT * FROM placed
