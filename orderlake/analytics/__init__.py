"""Business reports and analyses of revenue, customers and deliveries."""
