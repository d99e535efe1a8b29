-- uses: load_operational_store
SELECT table_name, rejected_rows FROM load_operational_store WHERE rejected_rows > 0
