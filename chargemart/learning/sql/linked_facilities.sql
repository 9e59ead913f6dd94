-- The least facility that each one reaches through shared phones and sites.
WITH RECURSIVE spelled AS (
    SELECT
        facility_id,
        regexp_replace(telephone_number, '[^0-9]', '', 'g') AS phone,
        [translate(trim(part, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            FOR part IN [address, zip_code]] AS site
    FROM raw_hospital_info
    WHERE facility_id IS NOT NULL
), contacts AS (
    SELECT facility_id, [phone] AS contact FROM spelled WHERE length(phone) = 10 AND phone <> '0000000000'
    UNION
    SELECT facility_id, site FROM spelled WHERE site[1] <> '' AND site[2] <> ''
), links AS (
    SELECT DISTINCT a.facility_id AS near, b.facility_id AS far FROM contacts a JOIN contacts b USING (contact)
), reached AS (
    SELECT facility_id, facility_id AS origin FROM spelled
    UNION
    SELECT far, origin FROM reached JOIN links ON near = facility_id WHERE origin < far
)
SELECT facility_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY facility_id
