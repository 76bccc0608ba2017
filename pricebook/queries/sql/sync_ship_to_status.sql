SELECT * FROM ${set_ship_to_status}
