SELECT row_id, nullif(region, '') AS region, nullif(name, '') AS name, nullif(road, '') AS road,
       nullif(filed_on, '') AS filed_on, nullif(phone, '') AS phone, nullif(legacy_intro, '') AS legacy_intro,
       area, lon, lat, floor, target
FROM deals_train
