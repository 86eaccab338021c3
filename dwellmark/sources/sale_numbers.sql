-- uses: sales
-- One row per sale and numeric column.
SELECT is_test, row_id, price, column_name, value::DOUBLE AS value
FROM (SELECT *, target AS price FROM sales)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    lot_main, lot_sub, area, contract_ym, contract_day, floor, built_year, cancelled_on, buildings,
    households, gross_area, residential_area, fee_area, units_to_60, units_60_85, units_85_135,
    units_over_135, footprint_area, parking, lon, lat, target))
