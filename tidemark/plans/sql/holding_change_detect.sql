-- Per staged holding with exactly one open version: null-safe difference per column.
with w as (
  select coalesce((select max(max_update_dt) from load_control where table_name = 'holding_history'),
                  timestamp '1900-01-01 00:00:00') as w
),
cap as (
  select x.*, coalesce(x.update_dt, x.create_dt) as c from holding_source x, w
  where x.book_id is not null and x.instrument_id is not null and coalesce(x.update_dt, x.create_dt) > w.w
),
ranked as (
  select *, row_number() over (partition by book_id, instrument_id order by c desc, qty desc nulls last,
    avg_cost desc nulls last, ccy desc nulls last, custodian desc nulls last, create_dt desc nulls last,
    update_dt desc nulls last) as rn
  from cap
),
s as (select * from ranked where rn = 1),
o as (select distinct * from holding_history where effective_to = timestamp '9999-12-31 00:00:00'),
oc as (select book_id, instrument_id from o group by book_id, instrument_id having count(*) = 1),
j as (select s.book_id, s.instrument_id, s.qty, s.avg_cost as s_cost, s.ccy, s.custodian as s_cust,
             o.quantity, o.avg_cost, o.currency, o.custodian, o.deleted_flg
      from s join o using (book_id, instrument_id) join oc using (book_id, instrument_id))
select book_id, instrument_id,
  qty is distinct from quantity as d_quantity, s_cost is distinct from avg_cost as d_avg_cost,
  ccy is distinct from currency as d_currency, s_cust is distinct from custodian as d_custodian,
  deleted_flg = 'Y' as tombstone,
  (deleted_flg = 'Y' or qty is distinct from quantity or s_cost is distinct from avg_cost
   or ccy is distinct from currency or s_cust is distinct from custodian) as changed
from j
