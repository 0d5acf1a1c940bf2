SELECT DISTINCT * FROM callbacks WHERE type = 'delivered'
