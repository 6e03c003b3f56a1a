-- uses: allocation_balance
SELECT * EXCLUDE (flavor) FROM allocation_balance
