"""Declared output columns of every query and job report, as Spark DDL."""

OUTPUT_COLUMNS: dict[str, str] = {
    "absent_active_members_week": "member_id bigint, first_name string, last_name string",
    "access_membership_validation": "access_id bigint, member_id bigint, entered_at timestamp_ntz, expected_result string, reason string",
    "active_member_ratio": "active bigint, total bigint, pct_active decimal(10,2)",
    "admit_booking_requests": "request_id bigint, accepted boolean, reason string, status string, amount decimal(10,2), booking_id bigint",
    "apply_late_fees": "invoice_id bigint, fee decimal(10,2), new_total decimal(10,2), new_balance decimal(10,2), new_status string",
    "approx_daily_unique_visitors": "day date, visitors bigint",
    "average_member_age": "avg_age decimal(10,1)",
    "avg_duration_by_space_type": "space_type string, avg_hours decimal(10,2)",
    "avg_entries_per_member": "avg_entries decimal(14,2)",
    "avg_invoice_by_plan": "plan_type_id bigint, plan_name string, avg_total decimal(14,2)",
    "avg_spend_per_paying_member": "avg_spend decimal(20,2)",
    "badge_owner_lookup": "code string, badge_id bigint, kind string, owner bigint",
    "billed_per_company": "company_id bigint, company_name string, billed decimal(20,2)",
    "billing_per_company_all": "company_id bigint, company_name string, billed decimal(20,2)",
    "block_delinquent_services": "order_id bigint, member_id bigint, new_status string",
    "booking_conflict_clusters": "booking_id bigint, space_id bigint, cluster_id bigint, cluster_size bigint, cluster_start timestamp_ntz, cluster_end timestamp_ntz",
    "booking_hours_and_cost": "booking_id bigint, hours decimal(10,2), cost decimal(12,2), start_open boolean, end_open boolean",
    "booking_invoices_above_average": "invoice_number string, booking_id bigint, total decimal(10,2)",
    "booking_overlaps": "space_id bigint, booking_a bigint, booking_b bigint, start_a timestamp_ntz, end_a timestamp_ntz, start_b timestamp_ntz, end_b timestamp_ntz",
    "booking_reminders": "booking_id bigint, member_id bigint, space_id bigint, start_at timestamp_ntz, recipient string, message string, created_at timestamp_ntz",
    "booking_share_by_month": "year int, month int, bookings bigint, pct decimal(10,2)",
    "bookings_per_space_type": "space_type string, bookings bigint",
    "bookings_today": "booking_id bigint, first_name string, last_name string, space_name string, start_at timestamp_ntz, end_at timestamp_ntz",
    "bookings_with_services": "booking_id bigint, first_name string, last_name string, space_name string, service_name string",
    "busiest_days": "day date, entries bigint",
    "busiest_spaces": "space_id bigint, space_name string, bookings bigint",
    "cancel_bookings_of_leavers": "booking_id bigint, member_id bigint, start_at timestamp_ntz, new_status string",
    "cancel_bookings_with_refund": "request_id bigint, booking_id bigint, accepted boolean, reason string, hours_ahead bigint, refund_pct int, refund decimal(10,2)",
    "cancellations_by_never_entered": "booking_id bigint, first_name string, last_name string, cancel_reason string",
    "check_rule_violations": "table_name string, rule string, row_id bigint",
    "check_space_availability": "request_id bigint, space_id bigint, available boolean, conflicts bigint, message string",
    "company_bookings_large": "company_id bigint, company_name string, bookings bigint",
    "company_income_share": "company_id bigint, company_name string, income decimal(20,2), pct decimal(10,2)",
    "confirm_bookings_with_payment": "request_id bigint, booking_id bigint, accepted boolean, reason string, method string, total decimal(10,2), due_on date",
    "consolidated_company_invoices": "company_id bigint, holder_member_id bigint, line_count bigint, total decimal(20,2), origin string, issued_on date, due_on date",
    "corporate_members_with_company": "member_id bigint, first_name string, last_name string, company_name string",
    "daily_attendance_report": "day date, entries bigint, members bigint, rejections bigint, peak_hour int, recipient string, message string",
    "daily_attendance_stream": "day date, entries bigint, members bigint, rejections bigint, peak_hour int",
    "daily_entries_last_month": "day date, entries bigint",
    "discounted_plan_prices": "member_id bigint, plan_type_id bigint, discount_pct int, price decimal(10,2)",
    "duplicate_key_check": "table_name string, key_column string, key_value string, copies bigint",
    "entries_by_weekday": "weekday int, day_name string, entries bigint",
    "entries_of_expired_members": "access_id bigint, first_name string, entered_at timestamp_ntz",
    "entries_per_company": "company_id bigint, company_name string, entries bigint",
    "entries_today": "access_id bigint, first_name string, last_name string, entered_at timestamp_ntz, result string",
    "entries_without_bookings": "member_id bigint, first_name string, last_name string",
    "event_hall_members_half_year": "member_id bigint, first_name string, last_name string",
    "expire_memberships": "membership_id bigint, member_id bigint, effective_end date, old_status string, new_status string",
    "expired_memberships_by_member": "member_id bigint, first_name string, last_name string, end_date date",
    "frequent_day_pass_buyers": "member_id bigint, first_name string, last_name string, day_passes bigint",
    "frequent_visitors_month": "member_id bigint, first_name string, last_name string, entries bigint",
    "headcount_per_company": "company_id bigint, name string, members bigint",
    "high_spending_members": "member_id bigint, first_name string, last_name string, spend decimal(20,2)",
    "idle_spaces_last_week": "space_id bigint, space_name string, space_type string",
    "income_by_month_last_year": "year int, month int, income decimal(20,2)",
    "income_per_method": "method string, income decimal(20,2)",
    "income_per_registered_member": "value decimal(20,2)",
    "income_this_year": "income decimal(20,2)",
    "ingest_raw_tables": "table_name string, rows_read bigint, duplicates_dropped bigint, quarantined bigint, kept bigint",
    "invoice_balance_stream": "invoice_id bigint, paid decimal(20,2), balance decimal(20,2)",
    "invoice_balances": "invoice_id bigint, paid decimal(20,2), balance decimal(20,2), new_status string, changed boolean",
    "invoice_fee_and_paid": "invoice_id bigint, fee decimal(12,2), paid decimal(20,2)",
    "invoice_numbering": "seq bigint, invoice_number string",
    "invoices_by_origin": "invoice_number string, first_name string, last_name string, total decimal(10,2), status string, issued_on date",
    "invoices_without_lines": "invoice_id bigint, concept_type string, ref_id bigint, quantity int, amount decimal(10,2)",
    "large_invoices": "invoice_number string, member_id bigint, total decimal(10,2), status string",
    "large_open_invoices": "invoice_number string, first_name string, last_name string, balance decimal(10,2), status string",
    "last_access_stream": "member_id bigint, last_entered_at timestamp_ntz, entries bigint",
    "last_month_income_by_origin": "income decimal(20,2)",
    "late_payments": "payment_id bigint, invoice_number string, due_on date, paid_at timestamp_ntz, days_late int",
    "long_bookings": "booking_id bigint, first_name string, last_name string, space_name string, hours bigint",
    "longest_registered_members": "member_id bigint, first_name string, last_name string, registered_on date, days_registered int",
    "mark_no_shows_with_penalty": "booking_id bigint, member_id bigint, new_status string, penalty decimal(10,2)",
    "meeting_room_morning_bookings": "booking_id bigint, first_name string, last_name string, space_name string, start_at timestamp_ntz",
    "member_measures": "member_id bigint, in_force boolean, days_left int, renewals bigint, bookings bigint, open_balance decimal(20,2), in_debt boolean, last_entry timestamp_ntz, inside boolean",
    "members_above_average_hours": "member_id bigint, first_name string, hours decimal(20,1)",
    "members_above_company_average": "member_id bigint, first_name string, company_name string, bookings bigint",
    "members_many_bookings": "member_id bigint, first_name string, last_name string, bookings bigint",
    "members_many_upcoming_bookings_month": "member_id bigint, first_name string, last_name string, bookings bigint",
    "members_never_booked": "member_id bigint, first_name string, last_name string",
    "members_never_entered": "member_id bigint, first_name string, last_name string",
    "members_never_paid_by_method": "member_id bigint, first_name string, last_name string",
    "members_per_plan": "plan_type_id bigint, plan_name string, members bigint",
    "members_with_many_plan_types": "member_id bigint, first_name string, last_name string, plans bigint",
    "members_with_membership_and_services": "member_id bigint, first_name string, last_name string",
    "members_with_membership_in_force": "member_id bigint, first_name string, last_name string, end_date date",
    "members_with_upcoming_booking_and_debt": "member_id bigint, first_name string, last_name string",
    "membership_invoices": "membership_id bigint, member_id bigint, company_id bigint, origin string, subtotal decimal(10,2), total decimal(10,2), issued_on date, due_on date, status string, invoice_number string",
    "membership_rejections": "access_id bigint, first_name string, last_name string, entered_at timestamp_ntz, reject_reason string",
    "memberships_expiring_soon": "membership_id bigint, member_id bigint, first_name string, last_name string, end_date date, days_left int",
    "monthly_access_counts": "member_id bigint, year int, month int, entries bigint",
    "monthly_billing_summary": "billed decimal(20,2), collected decimal(20,2), recipient string, message string, created_at timestamp_ntz",
    "monthly_income_cumulative": "month int, income decimal(20,2), cumulative decimal(20,2)",
    "monthly_top_members": "ranking string, members_listed int, recipient string",
    "most_frequent_visitors": "member_id bigint, first_name string, last_name string, entries bigint",
    "multiple_daily_entries": "member_id bigint, first_name string, last_name string, day date, entries bigint",
    "new_memberships_weekly_report": "new_memberships bigint, recipient string, message string, created_at timestamp_ntz",
    "no_show_bookings": "booking_id bigint, first_name string, last_name string, space_name string, start_at timestamp_ntz",
    "no_show_stream": "booking_id bigint, member_id bigint, booking_day date",
    "open_balances": "invoice_number string, first_name string, last_name string, total decimal(10,2), balance decimal(10,2), due_on date",
    "open_visits": "access_id bigint, member_id bigint, first_name string, last_name string, entered_at timestamp_ntz",
    "orphan_reference_check": "table_name string, column_name string, row_id bigint, missing_value bigint",
    "out_of_hours_alert": "day date, n bigint, recipient string, message string",
    "out_of_hours_entries": "access_id bigint, first_name string, last_name string, entered_at timestamp_ntz, result string",
    "over_capacity_bookings": "booking_id bigint, member_id bigint, space_id bigint, space_name string, attendees int, capacity int, excess int, first_name string, last_name string",
    "partial_invoices_paid": "invoice_number string, total decimal(10,2), paid decimal(20,2), balance decimal(10,2)",
    "paying_members_never_entered": "member_id bigint, first_name string, last_name string",
    "payment_reminders": "invoice_id bigint, member_id bigint, invoice_number string, balance decimal(10,2), recipient string, message string, created_at timestamp_ntz",
    "payments_by_method": "payment_id bigint, invoice_number string, amount decimal(10,2), paid_at timestamp_ntz",
    "peak_presence": "day date, peak bigint, peak_at timestamp_ntz",
    "premium_members_with_upcoming_bookings": "member_id bigint, first_name string, last_name string",
    "purge_old_access_log": "access_id bigint, entered_at timestamp_ntz",
    "purge_old_no_shows": "booking_id bigint, member_id bigint, end_at timestamp_ntz",
    "qr_rejections": "access_id bigint, first_name string, presented_code string, reject_reason string",
    "recent_cancelled_payments": "payment_id bigint, invoice_number string, amount decimal(10,2), paid_at timestamp_ntz",
    "recently_cancelled_bookings": "booking_id bigint, first_name string, last_name string, space_name string, created_at timestamp_ntz, cancel_reason string",
    "recently_registered_members": "member_id bigint, first_name string, last_name string, registered_on date",
    "register_memberships": "request_id bigint, member_id bigint, plan_type_id bigint, accepted boolean, reason string, membership_id bigint, start_date date, end_date date, status string",
    "release_unattended_bookings": "booking_id bigint, member_id bigint, start_at timestamp_ntz, new_status string",
    "release_unconfirmed_bookings": "booking_id bigint, member_id bigint, space_id bigint, old_status string, new_status string, cancel_reason string",
    "renew_memberships": "request_id bigint, member_id bigint, accepted boolean, reason string, plan_type_id bigint, start_date date, end_date date, membership_id bigint",
    "renewal_reminders": "membership_id bigint, member_id bigint, recipient string, end_date date, subject string, message string, created_at timestamp_ntz",
    "repeat_service_orders": "member_id bigint, first_name string, last_name string, service_id bigint, service_name string, orders bigint",
    "scan_decisions_stream": "scan_id bigint, presented_code string, scanned_at timestamp_ntz, member_id bigint, allowed boolean, reason string",
    "service_income": "income decimal(20,2)",
    "single_method_payers": "member_id bigint, first_name string, last_name string, method string",
    "space_attendance": "space_id bigint, bookings bigint, attended bigint, booked_hours decimal(20,2), attended_hours decimal(20,2)",
    "space_hours_last_month": "space_id bigint, space_name string, bookings bigint, hours decimal(20,1)",
    "space_occupancy_rate": "space_id bigint, month date, open_hours decimal(10,2), booked_hours decimal(10,2), rate decimal(5,2)",
    "space_type_share": "space_type string, bookings bigint, pct decimal(10,2)",
    "suspend_delinquent_memberships": "membership_id bigint, member_id bigint, new_status string",
    "suspended_members": "member_id bigint, first_name string, last_name string",
    "suspended_members_notice": "suspended bigint, recipient string, message string, created_at timestamp_ntz",
    "sync_last_access": "member_id bigint, stored timestamp_ntz, computed timestamp_ntz",
    "top_companies_active_members": "company_id bigint, company_name string, active_members bigint",
    "top_payers": "member_id bigint, first_name string, last_name string, paid decimal(20,2)",
    "top_private_office_bookers": "member_id bigint, first_name string, last_name string, bookings bigint",
    "top_service_buyers": "member_id bigint, first_name string, last_name string, orders bigint",
    "top_space_last_month": "space_id bigint, space_name string, bookings bigint",
    "top_spaces_quarter": "space_id bigint, space_name string, bookings bigint",
    "top_spenders_all_members": "member_id bigint, first_name string, last_name string, spend decimal(20,2)",
    "top_visitors_by_time_band": "member_id bigint, first_name string, last_name string, entries bigint",
    "vip_members": "member_id bigint, first_name string, last_name string, bookings bigint, billed decimal(20,2)",
    "visit_hours": "access_id bigint, member_id bigint, hours decimal(10,2)",
    "visit_pairing_stream": "entry_scan_id bigint, presented_code string, entered_at timestamp_ntz, exited_at timestamp_ntz, closed_by string",
    "void_invoices": "invoice_number string, member_id bigint, total decimal(10,2), void_reason string",
    "weekend_bookings": "booking_id bigint, first_name string, last_name string, space_name string, start_at timestamp_ntz, day_name string",
    "weekend_only_visitors": "member_id bigint, first_name string, last_name string",
    "weekly_inactive_members_report": "inactive bigint, recipient string, message string, created_at timestamp_ntz",
    "weekly_occupancy_report": "completed bigint, recipient string, message string, created_at timestamp_ntz",
    "ytd_income_notice": "year int, income decimal(20,2), recipient string, message string, created_at timestamp_ntz",
    "available_spaces": "space_id bigint, code string, name string, space_type string, capacity int",
    "member_directory": "member_id bigint, national_id string, first_name string, last_name string, email string, phone string, status string, company_id bigint, company_name string",
    "member_bookings_by_status": "member_id bigint, status string, bookings bigint",
    "receivables_aging": "member_id bigint, not_due decimal(20,2), days_30 decimal(20,2), days_60 decimal(20,2), days_90 decimal(20,2), older decimal(20,2), total decimal(20,2)",
    "billing_reconciliation": "kind string, item_id bigint, member_id bigint, problem string, bills bigint, billed decimal(20,2)",
    "member_account_statement": "member_id bigint, kind string, entry_id bigint, entry_at timestamp_ntz, amount decimal(10,2), balance decimal(20,2)",
    "membership_retention": "cohort date, month date, members bigint, retained bigint, rate decimal(5,2)",
}
