-- Live quantity and cost per book and normalised currency.
with l as (select distinct * from holding_history
           where effective_to = timestamp '9999-12-31 00:00:00' and deleted_flg = 'N')
select book_id, upper(trim(currency)) as currency, count(*) as positions, sum(quantity) as quantity,
       sum(case when quantity is not null and avg_cost is not null then quantity * avg_cost end) as cost
from l group by book_id, upper(trim(currency))
