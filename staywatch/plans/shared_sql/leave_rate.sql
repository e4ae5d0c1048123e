((20000 * leavers + total) // (2 * total)) / 100 AS leave_rate
