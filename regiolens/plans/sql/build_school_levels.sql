SELECT school_id, CAST(level_id AS INTEGER) AS level_id FROM school_levels
