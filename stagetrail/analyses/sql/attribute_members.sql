with documents as (select application_id as id, attributes as body from raw_applications)
select * rename (id as application_id) from $json_members
