-- Account rows updated before they were created, with the gap in whole seconds.
select acct_id, create_dt, update_dt,
       cast(floor(epoch_us(create_dt) / 1000000.0 - epoch_us(update_dt) / 1000000.0) as bigint) as gap_seconds
from acct_source where update_dt < create_dt
