-- Emoji display variant of each stored focus slot.
SELECT slot, CASE slot
  WHEN 'Morning Routine' THEN '🌅 Morning Routine'
  WHEN 'Deep Work Block 1' THEN '🎯 Deep Work Block 1'
  WHEN 'Admin Block 1' THEN '📋 Admin Block 1'
  WHEN 'Recharge & Rest' THEN '🔋 Recharge & Rest'
  WHEN 'Deep Work Block 2' THEN '🎯 Deep Work Block 2'
  WHEN 'Admin Block 2' THEN '📋 Admin Block 2'
  WHEN 'Shutdown Routine' THEN '🌙 Shutdown Routine' END AS emoji_variant
FROM (SELECT DISTINCT focus_slot AS slot FROM tasks WHERE focus_slot IS NOT NULL)
