-- uses: sales
-- One row per sale and text column.
SELECT is_test, row_id, column_name, value
FROM sales
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    region, lot, name, road, filed_on, deal_type, broker_location, complex_type, phone, fax, legacy_intro,
    tenure_type, management_type, corridor_type, heating_type, builder, developer, occupancy_approved_on,
    homepage, registered_on, modified_on, insurance_no, security_type, power_contract, cleaning_type,
    mandate_class, complex_approved_on, permit, fee_uploaded, complex_applied_on))
