SELECT * FROM movement WHERE qty_milli < 0
