-- Distinct holding key pairs whose digits written together are equal.
with p as (
  select book_id, instrument_id from holding_history where instrument_id is not null
  union select book_id, instrument_id from holding_keys where book_id is not null and instrument_id is not null
  union select book_id, instrument_id from holding_source where book_id is not null and instrument_id is not null
),
t as (select *, cast(book_id as varchar) || cast(instrument_id as varchar) as key_text from p)
select a.key_text, a.book_id as book_a, a.instrument_id as instrument_a, b.book_id as book_b,
       b.instrument_id as instrument_b
from t a join t b on a.key_text = b.key_text
 and (a.book_id < b.book_id or (a.book_id = b.book_id and a.instrument_id < b.instrument_id))
