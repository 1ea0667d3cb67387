-- uses: growing
SELECT * FROM growing
