-- uses: code_list_first_match, unlisted_network_prices
SELECT * FROM code_list_first_match
UNION ALL BY NAME
SELECT *, plmn AS matched_plmn FROM unlisted_network_prices
