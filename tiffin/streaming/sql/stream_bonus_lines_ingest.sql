SELECT * FROM ${bonus_lines}
