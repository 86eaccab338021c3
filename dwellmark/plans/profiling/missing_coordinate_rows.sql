SELECT row_id, region, road, lot,
       CASE WHEN lon IS NULL AND lat IS NULL THEN 'both' WHEN lon IS NULL THEN 'lon' ELSE 'lat' END AS missing
FROM deals_train
WHERE lon IS NULL OR lat IS NULL
