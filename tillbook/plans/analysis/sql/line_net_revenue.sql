SELECT item_id, order_id, net AS net_exact, net_rounded FROM $valued_lines
