SELECT DISTINCT product FROM h
