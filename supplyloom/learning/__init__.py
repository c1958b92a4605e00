"""Models trained on order and purchase history."""
