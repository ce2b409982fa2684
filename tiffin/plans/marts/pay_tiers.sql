-- The couriers' pay tiers: from which mean rating, below which, share of the order, and floor.
FROM (VALUES (1, 0.0, 4.0, 0.05, 100),
             (2, 4.0, 4.5, 0.07, 150),
             (3, 4.5, 4.9, 0.08, 175),
             (4, 4.9, 9.9, 0.10, 200)) AS tiers (tier, rated_from, rated_below, share, least_pay)
