SELECT * FROM order_outcomes WHERE funnel = 'TryShip'
