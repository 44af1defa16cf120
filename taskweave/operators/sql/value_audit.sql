-- Distinct stored focus slots, their row counts and whether each is a plain slot.
SELECT focus_slot AS value, count(*) AS row_count,
       focus_slot IN ('Morning Routine', 'Deep Work Block 1', 'Admin Block 1', 'Recharge & Rest',
                      'Deep Work Block 2', 'Admin Block 2', 'Shutdown Routine') AS allowed
FROM tasks WHERE focus_slot IS NOT NULL GROUP BY focus_slot
