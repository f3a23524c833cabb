-- needs: bug_features
SELECT bug_id, label, bucket, CASE bucket WHEN 2 THEN 'cv' WHEN 3 THEN 'test' ELSE 'train' END AS split
FROM (
    SELECT bug_id, label, (('0x' || substr(md5('29:' || bug_id), 1, 8))::BIGINT % 4)::INT AS bucket
    FROM bug_features
)
