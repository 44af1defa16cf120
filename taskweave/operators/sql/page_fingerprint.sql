-- SHA-256 of the compact JSON of each current page's business fields (edited since 2025-01-08).
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_edited_time DESC, exported_at DESC,
                                 export_file DESC) AS r
    FROM page_versions WHERE last_edited_time >= TIMESTAMPTZ '2025-01-08 00:00:00+00'
  ) WHERE r = 1 AND NOT archived
), f AS (
  SELECT id, properties['Priority'].select.name AS rp, properties['Status'].select.name AS rs,
         properties['Focus Slot'].select.name AS slot_raw,
         coalesce(properties['Task'].title[1].plain_text, '') AS title,
         coalesce(lower(properties['Domain'].select.name), '') AS domain,
         coalesce(lower(properties['Venture'].select.name), '') AS venture,
         coalesce(properties['Project'].rich_text[1].plain_text, '') AS project,
         coalesce(properties['Milestone'].rich_text[1].plain_text, '') AS milestone,
         coalesce(properties['Due Date'].date.start, '') AS due,
         coalesce(properties['Assignee'].rich_text[1].plain_text, '') AS assignee,
         coalesce(properties['Focus Date'].date.start, '') AS focus_date,
         coalesce(properties['Linked'].checkbox, false) AS linked,
         nullif(properties['Supabase Task ID'].rich_text[1].plain_text, '') AS source_task_id
  FROM cur
), c AS (
  SELECT *,
    CASE WHEN rp IS NULL OR rp = '' THEN ''
         WHEN contains(lower(rp), 'p0') OR contains(lower(rp), 'urgent') THEN 'P0'
         WHEN contains(lower(rp), 'p1') OR contains(lower(rp), 'high') OR contains(rp, '🔥') THEN 'P1'
         WHEN contains(lower(rp), 'p2') OR contains(lower(rp), 'medium') OR contains(rp, '🟡') THEN 'P2'
         WHEN contains(lower(rp), 'p3') OR contains(lower(rp), 'low') OR contains(rp, '🟢') THEN 'P3'
         ELSE 'P2' END AS priority,
    CASE WHEN rs IS NULL OR rs = '' THEN ''
         WHEN regexp_matches(rs, '[\x{1F400}-\x{1F7FF}\x{2705}\x{23F8}\x{FE0F}]') THEN
           CASE WHEN contains(rs, 'On Hold') THEN 'On Hold' WHEN contains(rs, 'In Progress') THEN 'In Progress'
                WHEN contains(rs, 'Done') OR contains(rs, 'Complete') THEN 'Done' ELSE 'To Do' END
         WHEN contains(lower(rs), 'hold') THEN 'On Hold'
         WHEN contains(lower(rs), 'progress') THEN 'In Progress'
         WHEN contains(lower(rs), 'done') OR contains(lower(rs), 'complete') THEN 'Done'
         ELSE 'To Do' END AS status,
    regexp_replace(regexp_replace(slot_raw,
      '^[\s\x{FEFF}#*0-9\x{A9}\x{AE}\x{203C}\x{2049}\x{2122}\x{2139}\x{2194}-\x{21AA}\x{231A}-\x{23FF}\x{24C2}\x{25AA}-\x{27BF}\x{2934}\x{2935}\x{2B05}-\x{2B55}\x{3030}\x{303D}\x{3297}\x{3299}\x{1F000}-\x{1FAFF}\p{Z}]+', ''),
      '[\s\p{Z}\x{FEFF}]+$', '') AS slot_stripped
  FROM f
), j AS (
  SELECT *, to_json({'title': title, 'domain': domain, 'venture': venture, 'project': project,
                     'milestone': milestone, 'priority': priority, 'due': due, 'assignee': assignee,
                     'status': status,
                     'focusSlot': CASE WHEN slot_raw IS NULL OR slot_raw = '' THEN ''
                                       ELSE coalesce((SELECT s FROM (VALUES ('Morning Routine'), ('Deep Work Block 1'),
                                         ('Admin Block 1'), ('Recharge & Rest'), ('Deep Work Block 2'),
                                         ('Admin Block 2'), ('Shutdown Routine')) v(s)
                                         WHERE lower(s) = lower(slot_stripped)), slot_stripped) END,
                     'focusDate': focus_date}) AS js
  FROM c
), h AS (
  SELECT *, sha256(replace(replace(replace(replace(replace(replace(replace(replace(replace(CAST(js AS VARCHAR),
           '\u000B', '\u000b'), '\u000E', '\u000e'), '\u000F', '\u000f'), '\u001A', '\u001a'),
           '\u001B', '\u001b'), '\u001C', '\u001c'), '\u001D', '\u001d'), '\u001E', '\u001e'),
           '\u001F', '\u001f')) AS hash
  FROM j
)
SELECT id, hash FROM h
