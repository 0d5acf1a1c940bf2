SELECT DISTINCT "from", "to", coalesce("from", 'null') || '#' || coalesce("to", 'null') AS key FROM inbound
