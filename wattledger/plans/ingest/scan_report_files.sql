SELECT path, feed,
       try_cast('20' || found[7:8] || '-' || found[4:5] || '-' || found[1:2] AS DATE)
           AS report_date,
       octet_length(content) AS size_bytes
FROM (
    SELECT *, regexp_extract(split_part(path, '/', -1), '\d\d\.\d\d\.\d\d_NLDC_PSP') AS found
    FROM report_files
)
WHERE ends_with(path, '.xls')
