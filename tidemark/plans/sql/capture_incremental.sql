-- Account source rows whose change time is strictly after the stored watermark.
select a.* from acct_source a
where coalesce(a.update_dt, a.create_dt) >
      coalesce((select max(max_update_dt) from load_control where table_name = 'acct_history'),
               timestamp '1900-01-01 00:00:00')
