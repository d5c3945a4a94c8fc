"""The food delivery service: users, dishes, orders, payments and the site log."""
