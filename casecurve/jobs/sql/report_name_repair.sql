WITH alike AS (
    SELECT place.*, stname, label.admin2 AS label,
        count(*) OVER (PARTITION BY country_region, province_state, place.admin2) AS candidates
    FROM (SELECT DISTINCT country_region, province_state, admin2 FROM daily_reports) place
    JOIN (SELECT DISTINCT stname, admin2 FROM county_labels) label
        ON lower(nfc_normalize(trim(province_state, ' '))) = lower(nfc_normalize(trim(stname, ' ')))
        AND lower(nfc_normalize(trim(place.admin2, ' '))) = lower(nfc_normalize(trim(label.admin2, ' ')))
    WHERE lower(nfc_normalize(trim(country_region, ' '))) = 'us'
)
SELECT year, month, day, if(label IS NULL, r.country_region, 'US') AS country_region,
    coalesce(stname, r.province_state) AS province_state, coalesce(label, r.admin2) AS admin2,
    site, last_update, confirmed, deaths, recovered, notes,
    label IS NOT NULL AND (r.country_region <> 'US' OR r.province_state <> stname OR r.admin2 <> label) AS repaired
FROM daily_reports r
LEFT JOIN (SELECT * FROM alike WHERE candidates = 1 OR (province_state = stname AND admin2 = label))
    USING (country_region, province_state, admin2)
