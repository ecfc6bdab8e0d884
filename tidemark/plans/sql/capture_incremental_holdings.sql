-- Holding source rows changed after the holdings watermark.
select h.* from holding_source h
where coalesce(h.update_dt, h.create_dt) >
      coalesce((select max(max_update_dt) from load_control where table_name = 'holding_history'),
               timestamp '1900-01-01 00:00:00')
