SELECT st FROM ship_to WHERE status = 'S'
