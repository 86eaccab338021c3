-- uses: address_outcomes
SELECT full_address, outcome, lon, lat, replies_used FROM address_outcomes
