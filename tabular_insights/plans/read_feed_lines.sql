-- Data lines of every season of the player-stat feed, headers removed by content.
SELECT regexp_extract(file, 'season=([^/]*)', 1) AS season, file, line_no, line
FROM player_stat_lines WHERE NOT starts_with(line, '#')
