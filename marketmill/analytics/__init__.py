"""Sales, shopper, payment, basket and delivery analyses."""
