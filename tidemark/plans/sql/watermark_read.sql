-- Watermark text per mapped history table; floor when absent or null.
select t.table_name,
       coalesce(cast(c.max_update_dt as varchar), '1900-01-01 00:00:00') as watermark
from (select distinct target_table as table_name from load_mapping) t
left join load_control c on c.table_name = t.table_name
