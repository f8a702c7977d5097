-- The odds are improved step by step until they have long stopped changing.
with recursive visits as (
    select application_id, channel, place,
        if(status = 'DECISIONED', decision_outcome, status) as state
    from $ordered_events join $clean_applications using (application_id)
    where status in ('SUBMITTED', 'UNDERWRITING', 'FUNDED', 'WITHDRAWN', 'EXPIRED')
        or status = 'DECISIONED' and decision_outcome in ('APPROVED', 'DECLINED')
    qualify state is distinct from lag(state) over (partition by application_id order by place)
),
moves as materialized (
    select channel, state, next_state, count(*) as n
    from (
        select *, lead(state) over (partition by application_id order by place) as next_state
        from visits
    )
    group by all
),
odds (pass, channel, state, visits, funding_probability) as (
    select 0, channel, state, sum(n)::bigint, 0::double from moves group by channel, state
    union all
    select
        here.pass + 1, here.channel, here.state, here.visits,
        if(here.state = 'FUNDED', 1, coalesce(sum(n * ahead.funding_probability), 0) / here.visits)
    from odds here
    join moves m on m.channel is not distinct from here.channel and m.state = here.state
    left join odds ahead
        on ahead.channel is not distinct from m.channel and ahead.state = next_state
    where here.pass < 500
    group by here.pass, here.channel, here.state, here.visits
)
select * exclude (pass) from odds where pass = 500
