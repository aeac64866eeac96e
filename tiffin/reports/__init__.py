"""Business reports on orders, menus, couriers and customers."""
