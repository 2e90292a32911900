{raw_orders}
