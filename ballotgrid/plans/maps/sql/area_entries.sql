-- uses: bundle_entries
SELECT *, unnest(['province', 'municipality']) AS area_level, unnest([province, municipality]) AS area_code
FROM bundle_entries
