"""SQL statements (DuckDB dialect) of what the dimension and feed clean-up jobs compute."""

ADMIN_ACCOUNTS_SQL = """
select id, kind,
  coalesce(case when json_valid(permissions)
                then json_extract_string(permissions, '$.admin') = 'true' end, false) as is_admin,
  coalesce(case when json_valid(permissions)
                then json_extract_string(permissions, '$.bot') = 'true' end, false) as is_bot
from accounts
"""

MEMBER_GEOGRAPHY_CLEAN_SQL = r"""
with t as (
  select id, county_state,
    nullif(regexp_replace(state, '^\s+|\s+$', '', 'g'), '') as st,
    nullif(regexp_replace(organization_name, '^\s+|\s+$', '', 'g'), '') as org,
    nullif(regexp_replace(county, '^\s+|\s+$', '', 'g'), '') as cty
  from members
)
select id, upper(st) as state_code, org as organization, cty || ', ' || upper(st) as county_label,
       county_state
from t
"""

CURRENT_WORKER_VERSION_SQL = """
select * from worker_versions
qualify row_number() over (partition by worker_id order by valid_from desc, snapshot_id desc) = 1
"""

WORKER_LICENCE_REDACTION_SQL = """
select snapshot_id, worker_id, vehicle, insurance_approved_by_id,
  insurance_approved_by_id is not null as has_insurance_approval,
  case when json_valid(applicant_data)
        and coalesce(json_type(applicant_data, '$.applicant.data.drivers_license_number'), 'NULL') <> 'NULL'
       then 'Has DL' end as dl_number_label
from worker_versions
"""

VISIT_ENRICHMENT_SQL = """
with cur as (
  select * from worker_versions where valid_to is null
  qualify row_number() over (partition by worker_id order by valid_from desc, snapshot_id desc) = 1
)
select v.id as visit_id, v.member_id, v.worker_id, v.state, v.scheduled_for,
  m.state as member_state, m.county_state as member_county_state,
  m.organization_name as member_organization_name, cur.vehicle as worker_vehicle
from visits v
left join members m on m.id = v.member_id
left join cur on cur.worker_id = v.worker_id
"""

PUSH_RECIPIENT_ACCOUNT_SQL = """
with x as (
  select id, visit_id, recipient,
    case when starts_with(recipient, 'Account ')
         then nullif(regexp_extract(recipient, '^Account ([a-z0-9-]+)', 1), '') end as account_id
  from member_messages where channel = 'PN'
)
select x.*, exists (select 1 from accounts a where a.id = x.account_id) as known_account from x
"""

COMMENT_REASON_CODES_SQL = r"""
with c as (
  select id, visit_id, creator_id, inserted_at,
    nullif(regexp_extract(translate(content, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                          '(^|[^A-Z])(VS[A-Z_\-)]+)', 2), '') as reason_code
  from visit_comments where visit_id is not null
)
select id, visit_id, creator_id, reason_code, inserted_at from c where reason_code is not null
"""

UI_EVENT_DEDUP_SQL = """
select * from ui_events
qualify row_number() over (partition by id order by received_at desc, "timestamp" desc, sent_at desc) = 1
"""
