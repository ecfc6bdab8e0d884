-- Control rows without mapping, mapped tables without control row, tables never loaded.
select distinct * from (
  select table_name, 'no_mapping' as issue from load_control
  where table_name not in (select target_table from load_mapping)
  union all
  select distinct target_table, 'no_control_row' from load_mapping
  where target_table not in (select table_name from load_control)
  union all
  select table_name, 'never_loaded' from load_control where max_update_dt is null
)
