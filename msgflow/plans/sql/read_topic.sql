SELECT DISTINCT * FROM callbacks
