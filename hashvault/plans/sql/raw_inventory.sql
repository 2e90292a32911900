{raw_inventory}
