"""Predictive and descriptive models fitted to the order history."""
