-- Staged holding rows: complete key pair, latest per pair, renamed.
with w as (
  select coalesce((select max(max_update_dt) from load_control where table_name = 'holding_history'),
                  timestamp '1900-01-01 00:00:00') as w
),
cap as (
  select h.*, coalesce(h.update_dt, h.create_dt) as c from holding_source h, w
  where h.book_id is not null and h.instrument_id is not null and coalesce(h.update_dt, h.create_dt) > w.w
),
ranked as (
  select *, row_number() over (partition by book_id, instrument_id order by c desc, qty desc nulls last,
    avg_cost desc nulls last, ccy desc nulls last, custodian desc nulls last, create_dt desc nulls last,
    update_dt desc nulls last) as rn
  from cap
)
select book_id, instrument_id, qty as quantity, avg_cost, ccy as currency, custodian, create_dt, update_dt
from ranked where rn = 1
