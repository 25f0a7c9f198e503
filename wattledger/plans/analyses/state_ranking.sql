-- uses: state_shares
SELECT *
FROM state_shares
QUALIFY row_number() OVER (PARTITION BY grid_code ORDER BY rank, state_name) <= 10
