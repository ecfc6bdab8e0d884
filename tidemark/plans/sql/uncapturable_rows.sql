-- Rows no incremental batch can capture: both change times null.
select 'acct_source' as table_name, count(*) as rows,
       count(distinct acct_id) as keys
from acct_source where create_dt is null and update_dt is null
union all
select 'holding_source', count(*),
       (select count(*) from (select distinct book_id, instrument_id from holding_source
        where create_dt is null and update_dt is null and book_id is not null and instrument_id is not null))
from holding_source where create_dt is null and update_dt is null
