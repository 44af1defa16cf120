-- Nested page properties flattened into the capture fields, one row per page version.
SELECT id, last_edited_time,
       coalesce(nullif(properties['Task'].title[1].plain_text, ''), 'Untitled') AS title,
       nullif(lower(properties['Domain'].select.name), '') AS domain,
       nullif(lower(properties['Venture'].select.name), '') AS venture,
       nullif(properties['Project'].rich_text[1].plain_text, '') AS project,
       nullif(properties['Milestone'].rich_text[1].plain_text, '') AS milestone,
       nullif(properties['Priority'].select.name, '') AS priority,
       nullif(properties['Status'].select.name, '') AS status,
       nullif(properties['Assignee'].rich_text[1].plain_text, '') AS assignee,
       nullif(properties['Due Date'].date.start, '') AS due_date,
       nullif(properties['Focus Date'].date.start, '') AS focus_date,
       nullif(properties['Focus Slot'].select.name, '') AS focus_slot,
       coalesce(properties['Linked'].checkbox, false) AS linked,
       nullif(properties['Supabase Task ID'].rich_text[1].plain_text, '') AS source_task_id,
       coalesce(nullif(lower(properties['Venture'].select.name), ''),
                nullif(lower(properties['Domain'].select.name), '')) AS area
FROM page_versions
