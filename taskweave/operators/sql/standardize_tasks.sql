-- Stored task vocabulary rewritten: migration-dialect status, bulk-dialect priority, emoji slots to plain.
SELECT id,
       CASE WHEN priority IS NULL THEN 'P2'
            WHEN lower(priority) LIKE '%p0%' OR lower(priority) LIKE '%urgent%' THEN 'P0'
            WHEN lower(priority) LIKE '%p1%' OR lower(priority) LIKE '%high%' THEN 'P1'
            WHEN lower(priority) LIKE '%p2%' OR lower(priority) LIKE '%medium%' THEN 'P2'
            WHEN lower(priority) LIKE '%p3%' OR lower(priority) LIKE '%low%' THEN 'P3'
            ELSE 'P2' END AS priority,
       CASE WHEN status IN ('To Do', 'In Progress', 'Done', 'On Hold') THEN status
            WHEN status IN ('In progress', 'in progress', 'in_progress', '🔄 In Progress') THEN 'In Progress'
            WHEN status IN ('Complete', 'complete', 'completed', '✅ Done') THEN 'Done'
            WHEN status IN ('On hold', 'on hold', 'on_hold', '⏸️ On Hold') THEN 'On Hold'
            ELSE 'To Do' END AS status,
       CASE focus_slot
            WHEN '🌅 Morning Routine' THEN 'Morning Routine'
            WHEN '🎯 Deep Work Block 1' THEN 'Deep Work Block 1'
            WHEN '📋 Admin Block 1' THEN 'Admin Block 1'
            WHEN '🔋 Recharge & Rest' THEN 'Recharge & Rest'
            WHEN '🎯 Deep Work Block 2' THEN 'Deep Work Block 2'
            WHEN '📋 Admin Block 2' THEN 'Admin Block 2'
            WHEN '🌙 Shutdown Routine' THEN 'Shutdown Routine'
            ELSE focus_slot END AS focus_slot
FROM tasks
